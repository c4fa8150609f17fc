"""Jobs for ingesting, archiving and maintaining stored data."""
