"""DataFrame transformations: curation steps and their underlying joins and scans."""
