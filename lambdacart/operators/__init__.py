"""DataFrame-to-DataFrame operators of the batch and live layers."""
