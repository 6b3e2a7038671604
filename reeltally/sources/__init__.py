"""Reading raw inputs, CSV in and out, named tables and the shared work folder."""
