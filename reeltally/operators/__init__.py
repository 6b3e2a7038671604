"""DataFrame operators of the curation: catalog and credits branches, linking,
inflation adjustment, validation, feed merging and collaboration components."""
