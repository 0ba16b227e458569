"""nestframe: relational-to-document pipelines and nested analytics on Spark.

The library reads a normalized university registry (departments, courses,
students, instructors, enrollments, teaching assignments), validates it,
nests it into four document collections with derived counts, and answers
analytical questions over both the flat and the nested form.  Every job is a
lazy Spark plan over DataFrames; nothing passes through the driver.
"""

__version__ = "0.1.0"
