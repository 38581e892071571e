"""The reports, one module per business area, each a ``Tables -> DataFrame`` function plus a job."""
