"""DataFrame -> DataFrame transformations. Each works on batch and streaming input
unless its docstring says otherwise."""
