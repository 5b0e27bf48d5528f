"""Reports over worker utilisation samples."""
