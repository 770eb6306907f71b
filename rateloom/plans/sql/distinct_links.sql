SELECT DISTINCT * FROM links
