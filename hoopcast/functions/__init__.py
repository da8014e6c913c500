"""Native column expressions that compile into the query plan and run entirely in the JVM."""
