"""Writers for reports, tables, images and other files."""
