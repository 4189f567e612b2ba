"""DataFrame-to-DataFrame operators over the league tables."""
