"""Cleaning, scoring and reporting for loan applications. Row-level transformations also support streaming."""
