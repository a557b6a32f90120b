"""Sources and sinks: raw tables, extract lines, extract files, the warehouse."""
