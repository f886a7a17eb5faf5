"""End-to-end jobs composed from the operators: harmonise, publish, deliver."""
