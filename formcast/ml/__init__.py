"""Points model: id encoding, scaling, keyed split, regression, metrics and persistence."""
