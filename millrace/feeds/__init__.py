"""Jobs that process a feed: a set of CSV objects that share a header and form one table."""
