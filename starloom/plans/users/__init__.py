"""User profiles and activity metrics, unaffected by the join fan-out in the warehouse fact tables."""
