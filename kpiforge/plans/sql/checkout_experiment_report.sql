WITH
@checkout_test
SELECT n_control, n_treatment, p_control, p_treatment, z, p_value, p_value < 0.05 AS significant,
       lift, lift - half_width AS ci_low, lift + half_width AS ci_high, lift / p_control AS relative_lift
FROM t CROSS JOIN n_tail
