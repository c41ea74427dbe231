"""DataFrame -> DataFrame operators: cleaning, features, summaries, hotspots, clustering, detections, versions, sites, estimates."""
