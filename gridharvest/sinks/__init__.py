"""Writers for a run's published outputs, along with the matching reader for each format."""
