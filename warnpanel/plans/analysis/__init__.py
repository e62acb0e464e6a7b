"""Jobs that analyse how the indicators relate to recessions and to each other."""
