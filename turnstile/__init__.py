"""Analytics and bulk processing of a gym chain's data on Spark: reports, integrity checks,
ordered workflows and booking streams."""
