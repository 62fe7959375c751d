"""Sources: raw tables, record logs and export lines, decoded into typed rows."""
