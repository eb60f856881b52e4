"""Jobs for ad hoc uploads: CSV objects that each have their own header and column types."""
