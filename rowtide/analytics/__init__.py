"""Reports and models built on the shop tables and their change logs."""
