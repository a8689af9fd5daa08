"""DataFrame-to-DataFrame operators of the headway analysis."""
