"""curbcast: street-parking availability analytics on Apache Spark.

The package turns raw occupancy readings, weather observations, pay-station
records, station limits and user searches into station catalogues, resampled
histories, training sets, per-station availability models and slot-by-slot
forecasts.  Every operator is a lazy DataFrame transformation, so one Spark
plan covers all stations and all searches at once.

Layout:

* ``sources``   -- readers and writers (Parquet tables, CSV feeds, stores)
* ``functions`` -- Column expressions (distance, calendar, harmonics, text)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- end-to-end jobs that take ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming jobs over the same tables
"""

__version__ = "0.4.0"
