"""DataFrame-to-DataFrame operators of the sales jobs; each works on batch and streaming frames
unless its docstring says otherwise."""
