"""Reports and load jobs over the payments table and its lake copy."""
