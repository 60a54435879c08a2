"""The school's grading rules, centralized so that all jobs apply them consistently."""

# Length of the ID prefix that identifies a student; longer IDs include a suffix.
SHORT_ID_LENGTH = 6

# Minimum questions attempted in a field for a student's accuracy to be considered reliable.
MIN_QUESTIONS = 10

# Inclusive thresholds for weak and strong fields, in percentage points from the school average.
WEAK_GAP = -10
STRONG_GAP = 5

# Minimum accuracy for each evaluation level; anything below the lowest threshold is critical.
LEVEL_FLOORS = {"excellent": 70, "good": 50, "warning": 35}
PASS_MARK = LEVEL_FLOORS["good"]

# Display labels for the evaluation levels in tables and reports.
LEVEL_LABELS = {
    "excellent": "優秀",
    "good": "良好",
    "warning": "要注意",
    "critical": "要改善",
}

# Minimum correct answers for each volume message; anything below the lowest is low volume.
VOLUME_FLOORS = {"volume_top": 180, "volume_high": 120, "volume_mid": 60}
