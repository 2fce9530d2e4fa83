"""Generic DataFrame transformations for data modelling, independent of any specific table."""
