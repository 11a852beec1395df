"""DataFrame-to-DataFrame operators of the bronze, star, quality, report and model steps."""
