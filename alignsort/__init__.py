"""alignsort: sort and partition SAM alignment text on Apache Spark.

Delivered SAM files arrive as one row per text line.  alignsort reads each
file's header into a contig dictionary, gives every record a genome-wide 64-bit
coordinate, validates the lines the sort depends on, and sorts all files at once
by coordinate or by POS, into sampled or arithmetic part layouts, with reports on
how balanced those layouts are.  Everything is built from DataFrame operations.
"""

__version__ = "0.1.0"
