"""Plans that derive each table and model from the export by connecting operators to their inputs."""
