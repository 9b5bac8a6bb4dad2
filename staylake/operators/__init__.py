"""Generic DataFrame operators: snapshot-aware, but independent of listings, hosts and prices."""
