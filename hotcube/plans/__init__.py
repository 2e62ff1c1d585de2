"""Named jobs over a folder of feed tables, and the transforms they compose."""
