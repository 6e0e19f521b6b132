"""Order sync runs: request parameters, progress and outstanding work."""
