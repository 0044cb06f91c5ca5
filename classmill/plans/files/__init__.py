"""Jobs that import and export tables as single files for use with other tools."""
