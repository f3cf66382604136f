"""Reading the input tables and saving results."""
