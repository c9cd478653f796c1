"""DataFrame-to-DataFrame operators over raw pages, records and catalogues."""
