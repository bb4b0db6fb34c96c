"""DataFrame-to-DataFrame transformations. None of them modify warehouse tables."""
