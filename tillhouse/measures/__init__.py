"""Named report measures, defined once and evaluated under any grouping, filter and period."""
