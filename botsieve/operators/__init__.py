"""DataFrame-to-DataFrame operators: parsing, windows, detection, registry,
labelling, traffic profiles and approximate summaries."""
