"""Usage and cost reporting for compute warehouses, based on query history."""
