"""DataFrame-to-DataFrame transformations. See ``varloom.plans`` for the jobs that publish output."""
