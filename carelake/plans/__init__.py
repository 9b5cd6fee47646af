"""Cleaning jobs and analytic products, as DataFrame-to-DataFrame functions."""
