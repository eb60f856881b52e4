"""Jobs that crawl a data lake's folders, then register and maintain its tables."""
