"""Reading raw and stored tables, validation, grids and sinks."""
