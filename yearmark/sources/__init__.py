"""Read input tables and JSON exports, and publish job outputs."""
