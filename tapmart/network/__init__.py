"""Transit network analysis: passenger flows, reachability, travel zones and stop entity resolution."""
