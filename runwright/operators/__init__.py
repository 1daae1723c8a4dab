"""DataFrame-to-DataFrame operators over whole fleets of repositories."""
