SELECT field, questions, correct, school_avg FROM school
