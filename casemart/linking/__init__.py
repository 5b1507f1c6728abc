"""Record linkage: account matching, incident clustering and precedent search."""
