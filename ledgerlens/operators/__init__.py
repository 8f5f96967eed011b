"""DataFrame -> DataFrame building blocks of the report and intake jobs."""
