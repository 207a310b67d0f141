"""DataFrame transforms, data-quality rules and reports over landed and curated flight legs."""
