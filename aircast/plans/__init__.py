"""Jobs that read stored tables, run the operators and keep their outputs."""
