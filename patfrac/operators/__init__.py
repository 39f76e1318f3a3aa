"""DataFrame operators: selection, keys, inventor rows, counts, reports, diagnostics, versions."""
