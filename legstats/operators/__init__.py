"""Generic DataFrame operators.  They take column names, so they work on any
origin-destination fact table; the analyses in ``legstats.plans`` bind them to
the leg table's columns."""
