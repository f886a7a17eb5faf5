"""districtflow: harmonise, validate, publish and audit linked, geographically
partitioned population microdata with Spark DataFrames.

People and households are simulated one district at a time; boundary changes
later merge old districts into new ones. The library re-keys the merged
tables so identifiers never collide and links between them stay intact,
validates every merged cell, writes and publishes the output by country and
year, and audits the published files for gaps, duplicates and empty outputs.
"""

__version__ = "0.1.0"
