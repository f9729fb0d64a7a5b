'[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]'
