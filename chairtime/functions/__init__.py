"""Column expressions shared by the jobs. All are JVM-side except the keyed
pseudonym and the partial-similarity scorer, which run as Arrow-batched UDFs."""
