"""tillwise: retail order analytics and churn modelling on Spark.

The package turns a raw marketplace order export into a cleaned order-lines
table, builds one feature row per customer (recency, frequency, monetary value
with quintile scores and a named segment), answers the sales and customer
questions a merchandising team asks of that data, and trains, compares,
explains and applies churn models with Spark ML.

Layout:

* ``functions``  column expressions (text cleaning, tolerant parsing, calendar keys)
* ``sources``    readers for the raw exports, with declared all-text schemas
* ``operators``  DataFrame-in / DataFrame-out building blocks (cleaning, RFM,
                 ranking, sales and customer reports, classification metrics)
* ``churn``      churn model preparation, training, explanation and scoring
* ``plans``      end-to-end jobs and the ``(spark, data_dir)`` runners of every report
* ``streaming``  continuous scoring of churn requests
"""

__version__ = "0.1.0"
