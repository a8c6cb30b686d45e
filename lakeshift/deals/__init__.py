"""Jobs that maintain a lakehouse of funding deals, built on this package's reusable components."""
