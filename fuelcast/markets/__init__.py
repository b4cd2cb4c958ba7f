"""Market analytics: time series, geospatial and competitor price analysis."""
