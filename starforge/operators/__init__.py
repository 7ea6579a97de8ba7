"""DataFrame -> DataFrame steps of the service-request warehouse."""
