"""Jobs built from the operators: the sales-mart build, report pages and
the entry points that read a folder of extracts."""
