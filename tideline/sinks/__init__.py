"""Output sinks. All writes run on executors, and every sink tolerates batch replays."""
