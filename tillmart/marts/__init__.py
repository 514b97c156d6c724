"""Jobs that publish the warehouse model as tables and refresh them."""
